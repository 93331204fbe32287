-- Ticks with exact repeated rows counted once.
SELECT DISTINCT * FROM ticks
