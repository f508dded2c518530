"""The article warehouse (snowflake schema): table creation, page loads and score merges."""
