"""Column expressions: feed line rules, typed parsing, path parts and hash sampling."""
