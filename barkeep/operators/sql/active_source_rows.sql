-- Staging rows from active configured sources with the source's priority.
SELECT s.*, c.priority AS source_priority
FROM price_staging s JOIN source_priority c ON s.source = c.source AND c.is_active
