"""DuckDB SQL fragments that restate the jobs' rules, for the reference queries that
sit beside each job (constants ending in ``_SQL``). They run over the input tables
registered as views under their own names, with the session zone at UTC."""

# Feed creation time 'EEE MMM dd HH:mm:ss +0000 yyyy' as a UTC TIMESTAMP, or NULL.
FEED_TS = "try_strptime({c}, '%a %b %d %H:%M:%S +0000 %Y')"

# Cleaning: delete ASCII punctuation, control characters and digits, then lower-case.
CLEAN = r"lower(regexp_replace({t}, '[!-/:-@\[-`{{-~\x00-\x1F\x7F0-9]', '', 'g'))"

# Tokens: split on runs of ASCII white space, empty pieces dropped.
TOKENS = r"list_filter(regexp_split_to_array({c}, '[ \t\n\x0B\f\r]+'), lambda x: x <> '')"

# Hashtags as written: '#' at the start or after white space, then non-white-space.
HASHTAGS = r"regexp_extract_all({t}, '(?:^|[ \t\n\x0B\f\r])(#[^ \t\n\x0B\f\r]+)', 1)"

# Trimmed text (leading and trailing ASCII white space removed).
TRIMMED = r"regexp_replace({t}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"

# Whole-tag test of one extracted tag against a literal tag without regex specials.
WHOLE_TAG = r"regexp_matches({t}, '{tag}([^\p{{L}}\p{{N}}_]|$)')"

# Distinct tag cores carried by a tag list.
CARRIED = r"list_distinct(flatten(list_transform({tags}, lambda t: regexp_extract_all(t, '#[\p{{L}}\p{{N}}_]+'))))"

LEXICON_CTE = r"""lex AS (
  SELECT DISTINCT w AS word, polarity FROM (
    SELECT polarity, unnest(regexp_split_to_array(regexp_replace(line, ';.*$', ''), '[ \t\n\x0B\f\r]+')) AS w
    FROM lexicon_lines) WHERE w <> ''),
lexw AS (
  SELECT word, max(CASE WHEN polarity = 'positive' THEN 1 ELSE 0 END) AS p,
         max(CASE WHEN polarity = 'negative' THEN 1 ELSE 0 END) AS n FROM lex GROUP BY word)"""


def english_rows(extra: str = "") -> str:
    """English archive rows with a row id ``rid``, ``ts`` and ``local`` (+5 h)."""
    return (f"SELECT row_number() OVER () AS rid, *, {FEED_TS.format(c='created_at')} AS ts, "
            f"{FEED_TS.format(c='created_at')} + INTERVAL 5 HOUR AS local "
            f"FROM tweets WHERE text IS NOT NULL AND lang = 'en' {extra}")


def scored_cte(posts_sql: str) -> str:
    """CTEs lex, lexw, posts (from ``posts_sql``), toks and scored (posts + score)."""
    return f"""{LEXICON_CTE},
posts AS ({posts_sql}),
toks AS (SELECT rid, unnest({TOKENS.format(c=CLEAN.format(t='text'))}) AS tok FROM posts),
sc AS (SELECT rid, sum(coalesce(p, 0) - coalesce(n, 0)) AS score
       FROM toks LEFT JOIN lexw ON lexw.word = toks.tok GROUP BY rid),
scored AS (SELECT posts.*, CAST(coalesce(sc.score, 0) AS INTEGER) AS score
           FROM posts LEFT JOIN sc USING (rid))"""


def timed_english_sql() -> str:
    return f"SELECT * FROM ({english_rows()}) WHERE ts IS NOT NULL"
