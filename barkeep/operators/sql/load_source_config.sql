-- The source configuration as loaded: is_active defaults to true; no rows when any rule is broken.
SELECT source, priority, coalesce(is_active, true) AS is_active, description
FROM source_priority
WHERE NOT EXISTS (
  SELECT 1 FROM source_priority
  WHERE source IS NULL OR length(source) = 0 OR length(source) > 40 OR priority IS NULL OR priority <= 0
     OR length(description) > 255)
  AND (SELECT count(*) FROM source_priority) = (SELECT count(DISTINCT source) FROM source_priority)
  AND (SELECT count(*) FROM source_priority) = (SELECT count(DISTINCT priority) FROM source_priority)
