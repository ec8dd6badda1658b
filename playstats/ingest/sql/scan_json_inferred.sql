WITH ${line_steps}
SELECT line_no, info ->> '$.player.name' AS player_name, info ->> 'comment' AS comment FROM object_parts
