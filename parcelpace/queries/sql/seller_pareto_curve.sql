-- uses: late_curves
SELECT member AS seller_id, * EXCLUDE (curve, member) FROM late_curves WHERE curve = 'seller'
