SELECT * FROM (
    VALUES ('detailed_description', 5, 50), ('detailed_description', 10, 80), ('genre', 5, 50), ('genre', 10, 80)
) AS settings (text_source, low, high)
