"""Common table expressions (CTEs) used to build the queries' DuckDB statements.

Each ``*_SOURCE`` fragment defines ``source``, with one row per document, for other CTEs to read.
"""


def pearson_sql(x: str, y: str) -> str:
    """Build a Pearson's r aggregate that is null for fewer than two pairs or a constant column."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def parse_decimal_sql(expr: str) -> str:
    """Build SQL that casts a decimal string such as ``-4.5`` to double; other input gives null."""
    return rf"TRY_CAST(regexp_extract({expr}, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE)"


def dump_fields_cte(source_table: str) -> str:
    """Build the ``dump`` CTE: ``source_table`` plus typed fields parsed from ``raw_line``."""
    return f"""
dump_parts AS (
    SELECT *, regexp_extract(raw_line, '(?s)^"([0-9]{{1,18}})","([^"]*)","([^"]*)","(.*)"$',
                             ['id', 'asin', 'rating', 'text']) AS part
    FROM {source_table}),
dump AS (
    SELECT * EXCLUDE (part), coalesce(part.id <> '', false) AS well_formed,
           TRY_CAST(part.id AS BIGINT) AS review_id,
           nullif(nullif(part.asin, ''), 'null') AS product_id,
           {parse_decimal_sql("part.rating")} AS rating,
           nullif(nullif(part.text, ''), 'null') AS text
    FROM dump_parts)"""


# A token is a run of characters other than Unicode whitespace and U+001C to U+001F.
TOKEN_PATTERN = (
    r"'[^\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)

SENTIMENT = """CASE WHEN NOT isfinite(rating) THEN NULL WHEN rating >= 3.5 THEN 'positive'
    WHEN rating <= 2.5 THEN 'negative' WHEN rating > 2.5 THEN 'neutral' END"""

SENTIMENT_COUNTS = """count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count"""

_REVIEW_FIELDS = (
    "id AS review_id, asin AS product_id, review_rating AS rating, review_text AS text"
)

REVIEW_SOURCE = f"source AS (SELECT id AS doc, {_REVIEW_FIELDS} FROM reviews)"

NEW_REVIEWS = f"""
    SELECT DISTINCT change_id AS doc, {_REVIEW_FIELDS} FROM review_changes WHERE op = 'insert'"""

NEW_SOURCE = f"source AS ({NEW_REVIEWS})"

CHANGE_DAYS = """
days AS (
    SELECT DISTINCT change_id AS doc, make_timestamp(epoch_us(changed_at))::DATE AS review_day
    FROM review_changes)"""

CHANGED_SOURCE = f"""
source AS (
    SELECT id AS doc, {_REVIEW_FIELDS}, NULL::BIGINT AS last_change_id
    FROM reviews WHERE id NOT IN (SELECT id FROM review_changes)
    UNION ALL
    SELECT DISTINCT id, {_REVIEW_FIELDS}, change_id
    FROM review_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id) AND op <> 'delete')"""

DUMP_SOURCE = f"""{dump_fields_cte("review_csv_lines")},
source AS (
    SELECT line_no AS doc, review_id, product_id, rating, text FROM dump WHERE well_formed)"""


def clean_reviews_cte(cte_name: str, source_table: str) -> str:
    """Build a CTE of reviews with a product ID and finite rating, adding sentiment and tokens."""
    return f"""
{cte_name} AS (
    SELECT doc, review_id, product_id, rating, coalesce(text, '') AS text, {SENTIMENT} AS sentiment,
           regexp_extract_all(coalesce(text, ''), {TOKEN_PATTERN}) AS tokens
    FROM {source_table} WHERE product_id IS NOT NULL AND isfinite(rating))"""


CLEAN_REVIEWS = clean_reviews_cte("kept", "source")

VOCABULARY = f"""{CLEAN_REVIEWS},
occurrences AS (
    SELECT doc, term, count(*) AS n
    FROM (SELECT doc, unnest(tokens) AS term FROM kept) GROUP BY ALL),
terms AS (
    SELECT row_number() OVER (ORDER BY sum(n) DESC, term) - 1 AS term_index, term,
           sum(n)::BIGINT AS term_count, count(*) AS doc_freq,
           ln(((SELECT count(*) FROM kept) + 1) / (count(*) + 1)) AS idf
    FROM occurrences GROUP BY term),
vocabulary AS (
    SELECT * REPLACE (term_index::INT AS term_index) FROM terms WHERE term_index < 1000)"""

FEATURES = f"""{VOCABULARY},
weights AS (
    SELECT doc, term_index, term, n, n * idf AS weight
    FROM occurrences JOIN vocabulary USING (term)),
units AS (
    SELECT doc, term, weight / sqrt(sum(weight * weight) OVER (PARTITION BY doc)) AS unit
    FROM weights WHERE weight > 0),
feature_lists AS (
    SELECT doc, list(term_index ORDER BY term_index) AS indices,
           list(term ORDER BY term_index) AS words, list(n ORDER BY term_index) AS counts,
           list(weight ORDER BY term_index) AS amounts
    FROM weights GROUP BY doc),
features AS (
    SELECT kept.*, coalesce(len(indices), 0)::INT AS feature_count,
           coalesce(indices, []) AS feature_indices, coalesce(words, []) AS feature_terms,
           coalesce(counts, [])::INT[] AS term_counts,
           coalesce(amounts, [])::FLOAT[] AS feature_weights
    FROM kept LEFT JOIN feature_lists USING (doc))"""

FEATURE_ARRAYS = "feature_count, feature_indices, feature_terms, feature_weights"

LENGTHS = """
lengths AS (
    SELECT product_id, count(*) AS review_count, count(nullif(text, '')) AS text_count,
           avg(length(nullif(text, ''))) AS avg_review_length,
           avg(rating) FILTER (isfinite(rating)) AS mean_rating
    FROM source GROUP BY product_id)"""

POINTS = f"""{LENGTHS},
points AS (
    SELECT doc_key, categories, price, lengths.*
    FROM products JOIN lengths ON asin = product_id WHERE isfinite(price) AND text_count > 0)"""

PEARSON = pearson_sql("avg_review_length", "price")

COEFFICIENT = f"SELECT {PEARSON} AS pearson_r, count(*) AS pair_count FROM points"

PHRASES = """
phrases AS (
    SELECT search_text, count(DISTINCT request_id) AS request_count FROM browse_requests
    WHERE filter_name = 'reviewText' AND search_text <> '' GROUP BY search_text)"""


def _json_string(path: str) -> str:
    return f"CASE WHEN json_type(body, '{path}') = 'VARCHAR' THEN body ->> '{path}' END"


EXPORT = f"""
export_bodies AS (
    SELECT line_no, CASE WHEN json_valid(raw_line) THEN raw_line::JSON END AS body
    FROM product_json_lines),
export_fields AS (
    SELECT *, coalesce({_json_string("/price")},
                       {_json_string("/price/$numberDecimal")},
                       {_json_string("/price/$numberDouble")},
                       {_json_string("/price/$numberInt")},
                       {_json_string("/price/$numberLong")}) AS price_text
    FROM export_bodies),
exported AS (
    SELECT line_no, coalesce(json_type(body) = 'OBJECT', false) AS well_formed,
           {_json_string("/_id/$oid")} AS doc_key, {_json_string("/asin")} AS product_id,
           CASE WHEN json_type(body, '/price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '/price')::DOUBLE ELSE {parse_decimal_sql("price_text")} END AS price
    FROM export_fields)"""
