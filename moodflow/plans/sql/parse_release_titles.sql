SELECT title, CASE WHEN valid THEN artist END AS artist, CASE WHEN valid THEN song END AS song,
       CASE WHEN valid THEN kind END AS kind, CASE WHEN valid THEN year END AS year, valid
FROM tparts
