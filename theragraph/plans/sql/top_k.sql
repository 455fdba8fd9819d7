SELECT (row_number() OVER (ORDER BY degree DESC, id))::INT AS rank, * FROM drugs_per_disease QUALIFY rank <= 5
