"""One function per report or load, each taking (spark, folder of tables)."""
