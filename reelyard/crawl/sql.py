"""What the reports on crawl records return, stated in DuckDB SQL over the input tables. The tests compare the two.

SQL cannot read HTML, so the queries on pages and widgets are tested against a plain tree walk instead.
"""

from reelyard.functions.sql import first_id, like_count, number, strip

MONEY_IN_USD = f"""
WITH texts AS (
    SELECT record_id, field, replace(replace({strip("stated")}, ' ', ''), ',', '') AS compact
    FROM (SELECT record_id, unnest(['budget', 'gross']) AS field, unnest([budget[1], gross[1]]) AS stated
        FROM crawl_records)
    WHERE stated IS NOT NULL
)
SELECT record_id, field, code,
       CASE WHEN compact = '' THEN 0 ELSE try_cast(regexp_replace(compact, '[^0-9]', '', 'g') AS bigint) END AS amount,
       CASE WHEN code IS NULL THEN amount ELSE try_cast(trunc(amount * rate) AS bigint) END AS usd
FROM texts LEFT JOIN (SELECT code, arg_max(rate, line_no) AS rate FROM currency_rates GROUP BY code)
    ON code = compact[:3]
"""


def _number_in(text: str) -> str:
    return number(strip(text), "int") + "::bigint"


RUNTIME_AND_RATIO = f"""
WITH texts AS (
    SELECT record_id, {strip("duration[-1]")} AS runtime, split_part(runtime, 'h', 2) AS after_hours,
           CASE WHEN contains(aspect_ratio, ':') THEN {strip("split_part(aspect_ratio, ':', 1)")}
                ELSE regexp_extract(aspect_ratio, '[0-9,.]+') END AS ratio
    FROM crawl_records
)
SELECT record_id,
       try_cast(CASE WHEN runtime = '' THEN 0
            WHEN contains(runtime, 'h') THEN 60 * {_number_in("split_part(runtime, 'h', 1)")}
                 + CASE WHEN contains(after_hours, 'min') THEN {_number_in("split_part(after_hours, 'min', 1)")}
                     ELSE 0 END
            WHEN contains(runtime, 'min') THEN {_number_in("replace(split_part(runtime, 'min', 1), ',', '')")}
       END AS int) AS duration,
       {number("ratio", "double")} AS aspect_ratio
FROM texts
"""

_TOP_ACTORS = ", ".join(
    f"max(name) FILTER (place = {n}) AS actor_{n}_name, max(likes) FILTER (place = {n}) AS actor_{n}_facebook_likes"
    for n in (1, 2, 3)
)

TOP_CAST = f"""
WITH entries AS (
    SELECT record_id, actor.actor_name AS name, {like_count("actor.actor_facebook_likes")} AS likes,
           row_number() OVER (PARTITION BY record_id ORDER BY likes DESC, listed) AS place
    FROM (SELECT record_id, unnest(cast_info) AS actor, generate_subscripts(cast_info, 1) AS listed FROM crawl_records)
)
SELECT record_id, coalesce(sum(likes), 0)::bigint AS cast_total_facebook_likes, {_TOP_ACTORS}
FROM crawl_records LEFT JOIN entries USING (record_id) GROUP BY record_id
"""

WIDGET_REQUESTS = f"""
WITH mentions AS (
    SELECT {first_id("movie_imdb_link", "tt")} AS entity_id, 'movie_title_id' AS entity_type, 'title' AS section
    FROM crawl_records
    UNION ALL SELECT {first_id("director_info.director_link", "nm")}, 'person_name_id', 'name' FROM crawl_records
    UNION ALL SELECT {first_id("actor.actor_link", "nm")}, 'person_name_id', 'name'
    FROM (SELECT unnest(cast_info) AS actor FROM crawl_records)
), requests AS (
    SELECT entity_id, entity_type, count(*) AS appearances,
           'https://likes.example/widget?href=http%3A%2F%2Ffilms.example%2F' || section || '%2F' || entity_id
               || '%2F' AS url
    FROM mentions WHERE entity_id IS NOT NULL GROUP BY entity_id, entity_type, section
)
SELECT *, url IN (SELECT url FROM like_widgets WHERE html IS NOT NULL) AS "stored" FROM requests
"""

UNPARSED_VALUE_SHAPES = f"""
WITH likes AS (
    SELECT record_id, unnest(list_concat([num_facebook_like, director_info.director_facebook_likes],
                                         [actor.actor_facebook_likes FOR actor IN cast_info])) AS suspect
    FROM crawl_records
), suspects AS (
    SELECT record_id, 'likes' AS kind, suspect FROM likes WHERE NOT regexp_full_match(suspect, '[0-9]{{1,12}}K?')
    UNION ALL
    SELECT record_id, 'money', {strip("CASE field WHEN 'budget' THEN budget[1] ELSE gross[1] END")} AS suspect
    FROM ({MONEY_IN_USD}) JOIN crawl_records USING (record_id)
    WHERE suspect <> '' AND (amount IS NULL OR (code IS NULL AND NOT starts_with(suspect, '$')))
    UNION ALL
    SELECT record_id, 'duration', {strip("crawl_records.duration[-1]")} AS suspect
    FROM ({RUNTIME_AND_RATIO}) parsed JOIN crawl_records USING (record_id)
    WHERE suspect <> '' AND parsed.duration IS NULL
)
SELECT kind, regexp_replace(suspect, '[0-9]+', '9', 'g') AS shape, count(*) AS occurrences,
       count(DISTINCT record_id) AS records, min(suspect) AS example
FROM suspects GROUP BY ALL
"""
