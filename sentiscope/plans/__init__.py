"""Jobs: each takes a session and the folder holding the input tables, returns a DataFrame.

Parameters have defaults so every job can run as it is; pass your own keyword,
pattern or limits for real questions.
"""

# Default search term of the keyword and pattern jobs: a topic the archives discuss.
DEFAULT_KEYWORD = "Night Market"
DEFAULT_PATTERN = "night market"
