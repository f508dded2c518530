"""Generic, skew-resistant DataFrame operators with no article-specific logic."""
