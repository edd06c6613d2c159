"""Native column expressions and SQL functions shared by every job."""
