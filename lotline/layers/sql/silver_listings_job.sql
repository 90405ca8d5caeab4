WITH delivered AS (SELECT *, DATE '2025-08-26' AS eventdate FROM ({{empty_as_null listings}}))
{{cleaned delivered}}
