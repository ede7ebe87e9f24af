SELECT coalesce(listed.pos, 0) AS pos, count(*) AS event_count, count(*) / sum(count(*)) OVER () AS event_share
FROM triggers this
JOIN triggers later ON later.run = this.run AND later.user_id = this.user_id AND later.step = this.step + 1
LEFT JOIN trigger_lists listed ON listed.run = this.run AND listed.seq = this.seq AND listed.product_id = later.product_id
WHERE this.run = 'events'
GROUP BY 1
