"""Writers: text layouts with exact file counts, named files with a journaled commit."""
