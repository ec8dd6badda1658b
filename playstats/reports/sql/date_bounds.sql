SELECT min(listened_at)::DATE AS first_day, max(listened_at)::DATE AS last_day FROM listens
