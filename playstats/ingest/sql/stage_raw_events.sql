WITH RECURSIVE ${line_steps},
documents AS (SELECT line_no AS number, event FROM objects),
${leaf_steps}
SELECT field_path, data_type, filled_count, first_number AS first_line_no FROM leaves
