WITH listens AS (${feed_listens})
${top_days_per_user}
