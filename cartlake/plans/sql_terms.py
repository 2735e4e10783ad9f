"""DuckDB SQL expression builders shared by the ``*_sql`` modules. Each takes and returns SQL strings."""

from cartlake.plans.demo import SALT

SPACE = r"\t-\r\x{85}\p{Z}"


def with_ctes(query: str, **ctes: str) -> str:
    """Wrap ``query`` in a WITH clause that defines the given CTEs."""
    return (
        "WITH "
        + ",\n".join(f"{name} AS ({sql})" for name, sql in ctes.items())
        + f"\nSELECT * FROM ({query})"
    )


def trimmed(text: str) -> str:
    return f"regexp_replace({text}, '^[{SPACE}]+|[{SPACE}]+$', '', 'g')"


def cleaned(text: str) -> str:
    return f"nullif(nullif({trimmed(text)}, ''), '-')"


def strip_zero_fraction(text: str) -> str:
    return rf"regexp_replace({text}, '\.0+$', '')"


def salted_hash(text: str) -> str:
    return f"sha256('{SALT}' || {text})"


def host(url: str) -> str:
    return f"lower(nullif(regexp_extract({url}, '^https?://([^/:?#]+)', 1), ''))"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {data_type}) END"


def integer(text: str) -> str:
    return _cast_if_matches(trimmed(text), "[+-]?[0-9]+", "BIGINT")


def number(text: str, data_type: str = "DOUBLE") -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return _cast_if_matches(trimmed(text), pattern, data_type)


def rounded(text: str) -> str:
    return f"try_cast(round({number(text, 'DECIMAL(38,12)')}) AS BIGINT)"


def from_epoch(seconds: str) -> str:
    return f"CASE WHEN {seconds} BETWEEN -62135596800 AND 253402300799 THEN make_timestamp({seconds} * 1000000) END"


def iso_time(text: str) -> str:
    value = trimmed(text)
    return f"""CASE WHEN NOT regexp_matches({value}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN NULL
                    WHEN regexp_matches({value}, ':.*[Z+-]') THEN timezone('UTC', try_cast({value} AS TIMESTAMPTZ))
                    ELSE try_cast({value} AS TIMESTAMP) END"""


def pct(numerator: str, denominator: str) -> str:
    """Compute a percentage rounded half up to two decimal places, using integer arithmetic."""
    return f"((20000 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0))) / 100.0"


def json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN {text}::JSON END END"


def scalar(value: str, path: str) -> str:
    return f"if(json_type({value}, '{path}') IN ('OBJECT', 'ARRAY'), NULL, json_extract_string({value}, '{path}'))"


def scalar_id(value: str, path: str) -> str:
    text = scalar(value, path)
    return f"CASE WHEN json_type({value}, '{path}') = 'DOUBLE' THEN {strip_zero_fraction(text)} ELSE {text} END"


def elements(value: str, path: str, lone_object: bool = False) -> str:
    object_branch = (
        f"WHEN 'OBJECT' THEN [json_extract({value}, '{path}')]" if lone_object else ""
    )
    return f"CASE json_type({value}, '{path}') WHEN 'ARRAY' THEN json_extract({value}, '{path}[*]') {object_branch} END"


def _price_digits(text: str) -> str:
    return f"regexp_replace(replace({text}, '\u066b', ','), '[^0-9.,]', '', 'g')"


def has_decimal_comma(text: str) -> str:
    return f"regexp_matches({_price_digits(text)}, ',[0-9]{{1,2}}$')"


def price(text: str) -> str:
    digits = _price_digits(text)
    normalized = f"if({has_decimal_comma(text)}, translate({digits}, ',.', '.'), translate({digits}, ',', ''))"
    return f"try_cast({normalized} AS DECIMAL(25,9))"


def money(amount: str) -> str:
    return f"try_cast(round({amount}, 2) AS DECIMAL(18,2))"


def device_type(user_agent: str) -> str:
    return f"""CASE WHEN regexp_matches({user_agent}, '(?i)ipad|tablet|kindle|silk|sm-t[0-9]')
                      OR ({user_agent} ILIKE '%android%' AND {user_agent} NOT ILIKE '%mobi%') THEN 'Tablet'
                    WHEN regexp_matches({user_agent}, '(?i)mobi|iphone|ipod|windows phone') THEN 'Mobile'
                    WHEN {user_agent} IS NOT NULL THEN 'Desktop' ELSE 'Unknown' END"""


def is_bot(user_agent: str) -> str:
    return f"(regexp_matches({user_agent}, '(?i)bot|crawler|spider|headless|slurp') IS TRUE)"
