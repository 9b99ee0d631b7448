"""DuckDB reference queries for the expected output of the city jobs."""

from salesatlas.functions.text import WHITE_SPACE

_SPACES = " || ".join(f"chr({ord(character)})" for character in WHITE_SPACE)
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Shared CTEs: split_lines, places, entries (places deduplicated by city, keeping the first) and catalog.
CATALOG = f"""
split_lines AS (
    SELECT line_no, string_split(trim(line_text, {_SPACES}), chr(9)) AS fields FROM gazetteer_lines
),
admin AS (
    SELECT fields[1] AS code, arg_max(fields[2], line_no) AS admin_name
    FROM (
        SELECT line_no, string_split(trim(line_text, {_SPACES}), chr(9)) AS fields
        FROM admin_code_lines
    )
    WHERE len(fields) >= 2
    GROUP BY ALL
),
places AS (
    SELECT line_no, bare[2] AS nombre, coalesce(admin_name, nullif(bare[11], '')) AS provincia,
           admin_name IS NOT NULL AS province_known,
           regexp_full_match(bare[5], '{_NUMBER}') AND regexp_full_match(bare[6], '{_NUMBER}')
               AS has_numbers,
           if(has_numbers, TRY_CAST(bare[5] AS DOUBLE), NULL) AS latitud,
           if(has_numbers, TRY_CAST(bare[6] AS DOUBLE), NULL) AS longitud,
           nullif(bare[18], '') AS zona_horaria,
           [lower(nombre), lower(coalesce(provincia, ''))] AS city
    FROM (
        SELECT line_no, [trim(field, {_SPACES}) FOR field IN fields] AS bare
        FROM split_lines
        WHERE len(fields) >= 19 AND fields[7] = 'P'
    )
    LEFT JOIN admin ON code = 'XE.' || bare[11]
),
entries AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS line_count
    FROM places
    QUALIFY line_no = min(line_no) OVER (PARTITION BY city)
),
catalog AS (
    SELECT row_number() OVER (ORDER BY coalesce(provincia, ''), nombre) AS ciudadid,
           nombre, provincia, latitud, longitud, zona_horaria
    FROM entries
)"""

GAZETTEER_LINE_AUDIT = f"""
WITH {CATALOG},
firsts AS (SELECT *, min(line_no) OVER (PARTITION BY city) AS first_line_no FROM places)
SELECT line_no, CAST(len(fields) AS INT) AS field_count,
       CASE WHEN len(fields) < 19 THEN 'short' WHEN first_line_no IS NULL THEN 'not_populated'
            WHEN first_line_no = line_no THEN 'kept' ELSE 'duplicate' END AS outcome,
       first_line_no, province_known
FROM split_lines LEFT JOIN firsts USING (line_no)
"""

REFRESHED_CITIES = f"""
WITH {CATALOG},
listed AS (
    SELECT city, nombre, provincia, zona_horaria,
           TRY_CAST(CAST(latitud AS VARCHAR) AS DECIMAL(9, 6)) AS latitud,
           TRY_CAST(CAST(longitud AS VARCHAR) AS DECIMAL(9, 6)) AS longitud
    FROM entries
),
known AS (SELECT *, [lower(nombre), lower(coalesce(provincia, ''))] AS city FROM ciudad)
SELECT ciudadid, k.nombre, k.provincia, l.latitud, l.longitud, l.zona_horaria, 'matched' AS outcome
FROM known k JOIN listed l USING (city)
UNION ALL
SELECT * EXCLUDE (city), 'kept' FROM known ANTI JOIN listed USING (city)
UNION ALL
SELECT (SELECT coalesce(max(ciudadid), 0) FROM ciudad)
           + row_number() OVER (ORDER BY coalesce(provincia, ''), nombre),
       nombre, provincia, latitud, longitud, zona_horaria, 'inserted'
FROM listed ANTI JOIN known USING (city)
"""

KEYED_CITIES = """
WITH supplied AS (
    SELECT ciudadid, nombre, provincia
    FROM (
        SELECT ciudadid, nombre, provincia, cambioid FROM cambios WHERE tabla = 'ciudad'
        UNION ALL SELECT ciudadid, nombre, provincia, NULL FROM ciudad
    )
    WHERE ciudadid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ciudadid ORDER BY cambioid DESC NULLS LAST) = 1
)
SELECT *, NULL AS cambioid FROM supplied
UNION ALL
SELECT DISTINCT
       (SELECT coalesce(max(ciudadid), 0) FROM supplied) + dense_rank() OVER (ORDER BY cambioid),
       nombre, provincia, cambioid
FROM cambios
WHERE tabla = 'ciudad' AND ciudadid IS NULL
"""

ASSIGNED_CITIES = """
WITH tickets AS (
    SELECT ciudadid AS drawn, row_number() OVER (ORDER BY ciudadid) - 1 AS ticket FROM ciudad
)
SELECT clienteid, ciudadid AS old_ciudadid, coalesce(ciudadid, drawn) AS ciudadid,
       clientes.ciudadid IS NULL AS assigned
FROM clientes JOIN tickets
  ON ticket = CAST('0x' || md5('42:' || clienteid)[:15] AS BIGINT) % (SELECT count(*) FROM ciudad)
"""

PROVINCE_MATCHES = """
WITH spellings AS (
    SELECT nullif(trim(provincia, ' '), '') AS provincia, count(DISTINCT ciudadid) AS cities,
           count(clienteid) AS customers
    FROM ciudad LEFT JOIN clientes USING (ciudadid)
    GROUP BY ALL
)
SELECT *,
       (SELECT min(provinciaid) FROM provincias WHERE upper(nombre) = upper(provincia))
           AS strict_id,
       (SELECT min(provinciaid) FROM provincias
        WHERE strip_accents(upper(nombre)) = strip_accents(upper(provincia))) AS folded_id
FROM spellings
"""


def _csv_field(column: str) -> str:
    quoted = f"""'"' || replace({column}, '"', '""') || '"'"""
    return rf"""if(regexp_matches({column}, '[,"\r\n]'), {quoted}, {column})"""


CITY_CSV_LINES = f"""
WITH {CATALOG}
SELECT 0 AS line_no, 'ciudadid,nombre,provincia,latitud,longitud,zona_horaria' AS line_text
UNION ALL
SELECT ciudadid, concat(
    ciudadid, ',', {_csv_field("nombre")}, ',', {_csv_field("provincia")}, ',',
    latitud, ',', longitud, ',', {_csv_field("zona_horaria")}
)
FROM catalog
"""


def _text_literal(column: str) -> str:
    return f"coalesce(chr(39) || replace({column}, chr(39), repeat(chr(39), 2)) || chr(39), 'NULL')"


CITY_SCRIPT_LINES = f"""
WITH {CATALOG}
SELECT 1 AS line_no, 'DELETE FROM CIUDAD;' AS line_text
UNION ALL
SELECT ciudadid + 1,
       'INSERT INTO CIUDAD (CIUDADID, NOMBRE, PROVINCIA, LATITUD, LONGITUD, ZONA_HORARIA) VALUES ('
       || concat_ws(
           ', ', ciudadid, {_text_literal("nombre")}, {_text_literal("provincia")},
           coalesce(latitud::VARCHAR, 'NULL'), coalesce(longitud::VARCHAR, 'NULL'),
           {_text_literal("zona_horaria")}
       ) || ');'
FROM catalog
UNION ALL
SELECT count(*) + 2, 'COMMIT;' FROM catalog
"""
