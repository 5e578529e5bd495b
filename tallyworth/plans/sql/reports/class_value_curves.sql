SELECT v.*, curve_10, curve_principal::DOUBLE * pow(1.05::DOUBLE, days / 365) AS curve_5
FROM ${value_by_class_wide} v JOIN ${compound_curve} USING (portfolio_id, date)
