SELECT * FROM drugs_per_disease
