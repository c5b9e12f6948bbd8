"""Reading feeds and canonical tables, and writing job outputs."""
