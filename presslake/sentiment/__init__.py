"""Headline sentiment: lexicon-based labelling, model training and scoring."""
