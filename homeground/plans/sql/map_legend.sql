SELECT class_rank, avm_income_ratio_category AS label, fill_color, count(*) AS places FROM mapped_places GROUP BY ALL
