"""DuckDB SQL fragments shared by the queries' ``_SQL`` statements."""

LONGEST_FIRST_ORDER = "led_tokens DESC, px_tokens DESC, article_id NULLS LAST, line_id"

IN_BUDGET = "led_tokens <= 16384 AND px_tokens <= 16384"

STORED_COUNTS = """(
    SELECT 'led' AS tokenizer, led_tokens AS tokens, counted_at FROM counted_papers
    UNION ALL SELECT 'px', px_tokens, counted_at FROM counted_papers)"""

HEADINGS = """(
    SELECT line_id, orig_split, unnest(section_names) AS heading,
           generate_subscripts(section_names, 1)::INT AS position
    FROM papers)"""


def joined(sentences: str) -> str:
    """Return SQL that concatenates non-null sentences with single spaces."""
    return f"coalesce(list_aggregate({sentences}, 'string_agg', ' '), '')"


def join_and_strip_tags(sentences: str) -> str:
    """Return SQL that concatenates sentences and strips their tags."""
    return f"regexp_replace({joined(sentences)}, '</?S>', '', 'g')"


def replace_punctuation(heading: str) -> str:
    """Return SQL that replaces punctuation in a heading with spaces."""
    return rf"""regexp_replace({heading}, '[.,;:!?*&()\[\]{{}}|"]', ' ', 'g')"""


def unmarked(heading: str) -> str:
    """Return SQL that strips markup from a heading."""
    stripped = rf"regexp_replace({heading}, '\[sec\p{{Nd}}*\]', '', 'g')"
    return rf"replace(regexp_replace({stripped}, '\[sec:level\p{{Nd}}*\]', '', 'g'), '*', '')"


def words(heading: str) -> str:
    """Return SQL that splits a heading into lowercase words."""
    word_pattern = r"[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+"
    return f"regexp_extract_all(lower(coalesce({heading}, '')), '{word_pattern}')"


def recognised(heading: str) -> str:
    """Return a SQL predicate that checks whether a heading contains a keyword."""
    keywords_sql = "(SELECT coalesce(list(keyword), []) FROM section_keywords)"
    return f"list_has_any({words(heading)}, {keywords_sql})"


HAS_RECOGNISED_HEADING = recognised(joined("section_names"))

RANKED_ELIGIBLE = f"""(
    SELECT line_id, article_id, led_tokens, px_tokens,
           row_number() OVER (ORDER BY {LONGEST_FIRST_ORDER}) AS length_rank
    FROM counted_papers WHERE {IN_BUDGET} AND {HAS_RECOGNISED_HEADING})"""

KEYWORD_MATCHES = f"""(
    SELECT * FROM (
        SELECT line_id, orig_split, position, unnest(words) AS keyword,
               generate_subscripts(words, 1) AS word_no
        FROM (SELECT *, {words(replace_punctuation("heading"))} AS words FROM {HEADINGS}))
    JOIN section_keywords USING (keyword))"""

DECIDING_KEYWORDS = f"""(
    SELECT * FROM {KEYWORD_MATCHES}
    QUALIFY word_no = max(word_no) OVER (PARTITION BY line_id, position))"""

JSON_OBJECTS = """(
    SELECT line_id, file_name, raw_line,
           CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{]')
                THEN raw_line END AS doc
    FROM paper_lines WHERE regexp_matches(raw_line, '[^ \\t]'))"""


def _is_array_or_null(field: str) -> str:
    return f"coalesce(json_type(doc, '$.{field}'), 'NULL') IN ('NULL', 'ARRAY')"


PARSED_LINES = f"""(
    SELECT line_id, file_name, doc, doc ->> '$.article_id' AS article_id,
           from_json(doc -> '$.article_text', '["VARCHAR"]') AS article_text,
           from_json(doc -> '$.abstract_text', '["VARCHAR"]') AS abstract_text,
           from_json(doc -> '$.section_names', '["VARCHAR"]') AS section_names,
           from_json(doc -> '$.sections', '[["VARCHAR"]]') AS sections,
           doc ->> '$.labels' AS labels
    FROM (SELECT line_id, file_name,
                 CASE WHEN {_is_array_or_null("article_text")} AND {_is_array_or_null("abstract_text")}
                       AND {_is_array_or_null("section_names")} AND {_is_array_or_null("sections")}
                       AND list_has_all(['NULL', 'ARRAY'], json_type(doc, '$.sections[*]'))
                      THEN doc END AS doc
          FROM {JSON_OBJECTS}))"""


def count_led_tokens(table: str) -> str:
    """Return a subquery counting LED ``tokens`` per distinct ``text``, one BPE merge per step."""
    space = r"\p{Z}\x09-\x0d\x85"
    pattern = rf"''(?:s|t|re|ve|m|ll|d)| ?\pL+| ?\pN+| ?[^{space}\pL\pN]+|[{space}]+"
    # DuckDB regexes don't support lookahead, so first split off all but the last space before a word.
    return f"""(
    WITH RECURSIVE numbered AS MATERIALIZED (
        SELECT text, row_number() OVER () AS text_no FROM (SELECT DISTINCT text FROM {table})),
    words AS (
        SELECT text_no, unnest(regexp_extract_all(text, '[{space}]*[^{space}]*')) AS word
        FROM numbered),
    pieces AS (
        SELECT text_no,
               unnest([gap] || regexp_extract_all(word[len(gap) + 1:], '{pattern}')) AS piece
        FROM (SELECT *, regexp_extract(word, '^([{space}]*)[{space}][^{space}]', 1) AS gap
              FROM words)),
    steps AS (
        SELECT DISTINCT piece, regexp_extract_all(hex(encode(piece)), '..') AS symbols FROM pieces
        UNION ALL
        SELECT piece, symbols[:i - 1] || [symbols[i] || symbols[i + 1]] || symbols[i + 2:]
        FROM (SELECT *, unnest(range(1, len(symbols))) AS i FROM steps)
        JOIN bpe_merges ON hex(left_bytes) = symbols[i] AND hex(right_bytes) = symbols[i + 1]
        QUALIFY row_number() OVER (PARTITION BY piece ORDER BY merge_rank, i) = 1),
    sums AS (
        SELECT text_no, sum(n) AS n FROM pieces
        JOIN (SELECT piece, min(len(symbols)) AS n FROM steps GROUP BY piece) USING (piece)
        GROUP BY text_no)
    SELECT text, (2 + coalesce(n, 0))::BIGINT AS tokens
    FROM numbered LEFT JOIN sums USING (text_no))"""
