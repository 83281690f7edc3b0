-- Served neighbourhood centres.
SELECT dong_code, si_do, gu, dong, lat, lon FROM dongs
