CASE WHEN abs(a.latitude) <= 90 AND abs(b.latitude) <= 90 AND abs(a.longitude) <= 180 AND abs(b.longitude) <= 180
THEN round(2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(a.latitude - b.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(a.longitude - b.longitude) / 2), 2)
))))::BIGINT END
