-- uses: evaluated_sets
SELECT * EXCLUDE (attribute, subgroup) FROM evaluated_sets WHERE attribute = 'overall'
