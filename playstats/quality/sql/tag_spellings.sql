SELECT tag, count(*) AS track_count, first(tag) OVER spellings AS usual_tag,
    first(count(*)) OVER spellings AS usual_track_count
FROM track_tags
GROUP BY tag
WINDOW spellings AS (PARTITION BY lower(trim(tag, ' ')) ORDER BY count(*) DESC, tag)
QUALIFY tag <> usual_tag
