SELECT (row_number() OVER (ORDER BY count(*) DESC, degree))::INT AS rank, degree AS drug_count,
    count(*) AS disease_count
FROM drugs_per_disease GROUP BY degree QUALIFY rank <= 5
