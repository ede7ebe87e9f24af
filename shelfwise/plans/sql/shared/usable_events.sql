-- The events with a finite score, and their UTC date of arrival.
SELECT *, make_timestamp(epoch_us(received_at))::DATE AS event_date FROM rating_events WHERE isfinite(score)
