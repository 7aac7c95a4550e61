-- Block value rows with their named place.
SELECT * FROM block_measures JOIN named_blocks USING (block_2020)
