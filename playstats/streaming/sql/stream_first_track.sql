WITH listens AS (${feed_listens})
${first_track_per_user}
