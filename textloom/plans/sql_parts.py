"""Shared pieces of the DuckDB check SQL used to test the jobs."""

# A token: a maximal run of anything but space, tab, LF, CR, VT and FF.
TOKEN_RE = r"'[^ \t\n\x0B\f\r]+'"

# Current version of every path, then the paths a folder job reads.
CURRENT_FILES = """
versions AS (SELECT DISTINCT * FROM text_files),
cur AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY folder, rel_path ORDER BY modified_at DESC, file_id DESC) = 1
),
rd AS (
  SELECT * FROM cur WHERE strpos(rel_path, '/') = 0 AND suffix(file_name, '.txt') AND readable
)"""

# LF-terminated lines of ``content``: the empty piece after a final LF is dropped.
LINES_OF_CONTENT = """CASE
  WHEN content IS NULL OR content = '' THEN []::VARCHAR[]
  WHEN suffix(content, chr(10)) THEN string_split(left(content, length(content) - 1), chr(10))
  ELSE string_split(content, chr(10)) END"""

TOKENS_OF_CONTENT = f"regexp_extract_all(content, {TOKEN_RE})"
