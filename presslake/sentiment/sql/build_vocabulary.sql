WITH ${vocabulary}
FROM vocabulary
