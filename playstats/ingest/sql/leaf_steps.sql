-- Shared steps on "documents", numbered JSON objects: every non-null value by its path, and the leaves among them.
fields (number, path, value) AS (
    SELECT number, []::VARCHAR[], event FROM documents
    UNION ALL
    SELECT number, list_append(fields.path, child.key), child.value
    FROM fields, json_each(fields.value) child
    WHERE json_type(fields.value) = 'OBJECT' AND child.type <> 'NULL'
),
not_nested AS (
    SELECT path, count(*) AS filled_count, min(number) AS first_number,
        CASE WHEN bool_and(regexp_full_match(value, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'number'
            WHEN bool_and(json_type(value) = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(json_type(value) = 'ARRAY') THEN 'array'
            ELSE 'text' END AS data_type
    FROM fields
    GROUP BY path
    HAVING bool_or(json_type(value) <> 'OBJECT')
),
leaves AS (
    SELECT array_to_string(path, '.') AS field_path, data_type, filled_count, first_number
    FROM not_nested leaf
    WHERE NOT EXISTS (
        FROM not_nested above WHERE len(above.path) < len(leaf.path) AND above.path = leaf.path[1:len(above.path)]
    )
)
