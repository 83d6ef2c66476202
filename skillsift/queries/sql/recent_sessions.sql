-- The sessions of the 30 days before the default analysis time.
-- uses: sessions_with_names
SELECT * FROM sessions_with_names WHERE started_at > TIMESTAMPTZ '2025-06-01 03:00:00+00'
