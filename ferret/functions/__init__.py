"""Column functions: text analysis, HTML parsing, URL resolution and scoring helpers."""
