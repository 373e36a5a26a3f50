-- Row count and distinct codes and names of the metro dimension.
SELECT count(*)::BIGINT AS rows, count(DISTINCT Code)::BIGINT AS distinct_codes, count(DISTINCT Area)::BIGINT AS distinct_areas FROM metro_areas
