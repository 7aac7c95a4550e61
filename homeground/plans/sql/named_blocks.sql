-- The blocks that lie in a named place.
SELECT * FROM clean_crosswalk WHERE place_2020_id IS NOT NULL AND placename IS NOT NULL AND stab IS NOT NULL
