"""Shared SQL fragments for the DuckDB reference queries."""

DISTINCT_UPLOADS = "(SELECT DISTINCT upload_id, content FROM text_uploads)"

IS_MISSING_COORDINATES = "coalesce(len(geolocation.coordinates) < 2, true)"


def words(text: str) -> str:
    """Build an expression that tokenizes text into a list of words."""
    cleaned = f"lower(regexp_replace({text}, '[,.?!;]', '', 'g'))"
    return rf"regexp_extract_all({cleaned}, '[^ \t-\r]+')"


def tokens(table: str = "corpus_lines", text: str = "line") -> str:
    """Build a subquery that explodes `text` into one `word` per row, keeping the other columns."""
    return f"(SELECT * EXCLUDE ({text}), unnest({words(text)}) AS word FROM {table})"


def positional_tokens(
    table: str = "corpus_lines", key: str = "line_id", text: str = "line"
) -> str:
    """Build a subquery of tokens with their positions: (`key`, line_no, pos, word)."""
    lines = rf"regexp_split_to_array({text}, '\r\n|\r|\n')"
    return f"""(
        SELECT {key}, line_no, generate_subscripts(w, 1) AS pos, unnest(w) AS word
        FROM (
            SELECT {key}, line_no, {words("one_line")} AS w
            FROM (
                SELECT {key}, generate_subscripts({lines}, 1) AS line_no,
                       unnest({lines}) AS one_line
                FROM {table})))"""


def adjacent_word_pairs(
    table: str = "corpus_lines", key: str = "line_id", text: str = "line"
) -> str:
    """Build a subquery of bigrams: (`key`, line_no, pos, word1, word2)."""
    return f"""(
        SELECT {key}, line_no, pos, word AS word1,
               lead(word) OVER (PARTITION BY {key}, line_no ORDER BY pos) AS word2
        FROM {positional_tokens(table, key, text)}
        QUALIFY word2 IS NOT NULL)"""


def anagram_signature(word: str = "word") -> str:
    """Build an expression that sorts a word's code points."""
    return f"array_to_string(list_sort(regexp_extract_all({word}, '(?s).')), '')"


def parse_double(text: str) -> str:
    """Build an expression that parses decimal text as a double, or null if invalid or infinite."""
    is_decimal = (
        rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({text}) AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def is_valid_position(lat: str = "lat", lon: str = "lon") -> str:
    """Build a predicate checking that a position is in range and not the (0, 0) placeholder."""
    in_range = f"abs({lat}) <= 90 AND abs({lon}) <= 180"
    return f"coalesce({in_range} AND ({lat} != 0 OR {lon} != 0), false)"


def positions_match(lat: str, lon: str) -> str:
    """Build a predicate checking that the flat coordinates match the given ones to 0.1 degrees."""
    return f"(abs(lat - ({lat})) <= 0.1::DOUBLE AND abs(lon - ({lon})) <= 0.1::DOUBLE)"


def haversine_distance(a: str = "a", b: str = "b") -> str:
    """Build an expression for the haversine distance in km between two tables' lat/lon columns."""
    h = (
        f"least(1, greatest(0, pow(sin(radians({b}.lat - {a}.lat) / 2), 2) + cos(radians({a}.lat))"
        f" * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))"
    )
    return f"(6371.0 * 2 * atan2(sqrt({h}), sqrt(1 - {h})))"


def typed_records(table: str = "meteorites") -> str:
    """Build a subquery that adds grams, lat, lon, geo_lat, geo_lon and is_mismatch to `table`."""
    return f"""(
        SELECT *, coalesce(isfinite(lat + lon + geo_lat + geo_lon)
                           AND NOT {positions_match("geo_lat", "geo_lon")}, false) AS is_mismatch
        FROM (
            SELECT *, {parse_double("mass")} AS grams,
                   {parse_double("reclat")} AS lat, {parse_double("reclong")} AS lon,
                   geolocation.coordinates[2] AS geo_lat, geolocation.coordinates[1] AS geo_lon
            FROM {table}))"""


def valid_locations(table: str) -> str:
    """Build a subquery of the rows with a valid (latitude, longitude), aliased as lat and lon."""
    return f"(SELECT *, latitude AS lat, longitude AS lon FROM {table} WHERE {is_valid_position()})"


def site_pairs(sites: str) -> str:
    """Build a subquery of all pairs of distinct sites (a, b), where a < b by (lat, lon)."""
    return f"""(
        SELECT a, b, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2,
               {haversine_distance()} AS distance
        FROM {sites} a, {sites} b
        WHERE a.lat < b.lat OR (a.lat = b.lat AND a.lon < b.lon))"""


SITE_PAIR_ORDER = "round(distance, 9), lat1, lon1, lat2, lon2"

WORD_COUNTS = f"(SELECT word, count(*) AS n FROM {tokens()} GROUP BY word)"

BIGRAM_COUNTS = (
    f"(SELECT word1, word2, count(*) AS n FROM {adjacent_word_pairs()} GROUP BY ALL)"
)

UPLOAD_PAIRS = adjacent_word_pairs(DISTINCT_UPLOADS, "upload_id", "content")

FINDS = f"(SELECT * FROM {typed_records()} WHERE {is_valid_position()})"

SITES = f"(SELECT lat, lon, count(*) AS n FROM {FINDS} GROUP BY ALL)"

LATEST_CHANGES = """(
    SELECT * FROM meteorite_updates WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1)"""

VALID_FILES = """(
    SELECT * FROM (
        SELECT *, CASE WHEN json_valid(content) THEN content ELSE 'null' END::JSON AS doc
        FROM meteorite_files)
    WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]')))"""

JSON_VALUES = rf"""(
    SELECT delivery_id, arrived_at, node.type,
           regexp_replace(replace(node.fullkey, '"', ''), '^\$\[\d+\]\.?', '') AS path
    FROM {VALID_FILES}, json_tree(doc) AS node
    WHERE node.fullkey LIKE '%.%')"""
