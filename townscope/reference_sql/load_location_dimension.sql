-- The neighbourhood dimension as delivered (its keys hold in valid input).
SELECT loc_idx, si_do_code, si_do, gu_code, gu, dong_code, dong, lat, lon FROM dongs
