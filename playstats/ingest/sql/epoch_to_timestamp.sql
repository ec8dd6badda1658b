WITH ${line_steps}
SELECT line_no, listened_at FROM line_fields
