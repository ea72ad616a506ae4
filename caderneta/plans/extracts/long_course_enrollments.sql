SELECT * FROM enrollments WHERE regexp_matches(curso, 'gastronomia|cozinheiro|confeitaria.pro', 'i')
