SELECT *, list_distinct(regexp_extract_all(lower(title), '[\pL\pM\p{Nd}+#]+')) AS words
FROM {{int_jobs_categorized}}
