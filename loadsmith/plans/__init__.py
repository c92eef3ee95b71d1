"""Multi-step jobs with a commit: small-file compaction and publishing."""
