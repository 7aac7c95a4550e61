-- The affordability classes, with the rounded ratios that they hold.
SELECT class_rank, above::DOUBLE AS above, up_to::DOUBLE AS up_to, label, fill_color
FROM (VALUES
    (1, 0, '2.9', 'Highly Inclusive: 0-2.9', '#00ff00'),
    (2, 2.9, '4.9', 'Inclusive: 3-4.9', '#a6d96a'),
    (3, 4.9, '9.9', 'At-Risk: 5-9.9', '#ffffbf'),
    (4, 9.9, '14.9', 'Exclusionary: 10-14.9', '#fdae61'),
    (5, 14.9, 'Infinity', 'Extremely Exclusionary: 15+', '#ff0000')
) AS classes (class_rank, above, up_to, label, fill_color)
