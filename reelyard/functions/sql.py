"""DuckDB equivalents of the text expressions, shared by the reference queries used in tests."""

_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}|{_SPACE}$', '', 'g')"


def number(text: str, sql_type: str, signed: bool = False) -> str:
    pattern = ("[+-]?" if signed else "") + (
        r"([0-9]+\.?[0-9]*|\.[0-9]+)" if sql_type == "double" else "[0-9]+"
    )
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS {sql_type}) END)"


def first_id(link: str, prefix: str) -> str:
    return f"nullif(regexp_extract({link}, '{prefix}[0-9]{{7,}}'), '')"


def metadata_imdbid(link: str) -> str:
    return f"try_cast(regexp_extract({link}, '/tt([0-9]+)/[^/]+$', 1) AS bigint)"


def title_url(imdbid: str) -> str:
    return f"printf('http://films.example/title/tt%07d/?ref_=fn_tt_tt_1', {imdbid})"


def like_count(text: str) -> str:
    return f"""(CASE WHEN regexp_full_match({text}, '[0-9]{{1,12}}K?')
        THEN try_cast(replace({text}, 'K', '000') AS bigint) ELSE 0 END)"""


def tags(text: str) -> str:
    return f"list_distinct([tag FOR tag IN string_split({text}, '|') IF tag <> ''])"


def hash_bucket(text: str) -> str:
    return f"(('0x' || substr(md5('17:' || {text}), 1, 8))::bigint % 10)::int"
