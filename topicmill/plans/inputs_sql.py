"""DuckDB reference queries for ``inputs`` and for parsing the dump into typed columns."""

from topicmill.plans.common_sql import (
    ARCHIVE_LINES,
    DUMP_OBJECTS,
    json_integer,
    json_string,
)
from topicmill.sources.comments import COMMENT_FIELDS

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _typed_field(name: str, data_type: str) -> str:
    text = json_string(name)
    json_type = f"json_type(doc, '$.{name}')"
    if data_type == "string":
        return text
    if data_type == "bigint":
        quoted_int = (
            f"if(regexp_full_match({text}, '[0-9]+'), try_cast({text} AS BIGINT), NULL)"
        )
        return f"coalesce({json_integer(name)}, {quoted_int})"
    return f"""CASE WHEN {json_type} = 'BOOLEAN' THEN (doc ->> '$.{name}') = 'true'
                    WHEN {json_type} IN {_NUMBER_TYPES} AND '{name}' = 'edited' THEN true END"""


_FIELDS = (
    f"{_typed_field(name, data_type)} AS {name}"
    for name, data_type in COMMENT_FIELDS.items()
)

TYPED_DUMP = f"SELECT line_id, {', '.join(_FIELDS)} FROM ({DUMP_OBJECTS})"

FIELD_TYPES = f"""
    WITH objects AS ({DUMP_OBJECTS}),
    fields AS (SELECT doc, unnest(json_keys(doc)) AS field FROM objects),
    kinds AS (SELECT field, json_type(doc, '/' || field) AS kind FROM fields)
    SELECT field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN {_NUMBER_TYPES} THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS n_lines, count(*) / (SELECT count(*) FROM objects) AS share
    FROM kinds GROUP BY 1, 2
"""

LINE_OUTCOMES = f"""
    SELECT file_name,
           CASE WHEN value = '' THEN 'blank'
                WHEN doc IS NULL THEN 'malformed'
                WHEN NOT json_exists(doc, '$.text') THEN 'no_text'
                WHEN text IS NULL THEN 'bad_text'
                WHEN lang IS NULL THEN 'no_lang'
                WHEN lang <> 'en' THEN 'other_lang'
                ELSE 'accepted' END AS outcome,
           count(*) AS n_lines
    FROM ({ARCHIVE_LINES}) GROUP BY ALL
"""
