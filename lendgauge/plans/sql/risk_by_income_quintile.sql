SELECT segment AS income_quintile, * EXCLUDE (dimension, segment)
FROM segments
WHERE dimension = 'income_quintile'
