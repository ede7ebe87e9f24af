-- The events whose lists matter: all of the run 'events', and each user's last in the other runs.
SELECT * FROM arrivals WHERE is_event AND (is_last OR run = 'events')
