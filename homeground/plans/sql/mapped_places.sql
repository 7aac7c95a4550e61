-- The classified places that get a colour.
SELECT p.*, class_rank, fill_color FROM place_affordability p JOIN ratio_classes ON label = avm_income_ratio_category
