SELECT community, if(score > 0, 'positive', 'negative') AS side,
    (row_number() OVER (PARTITION BY community, score > 0 ORDER BY abs(score) DESC, magnitude DESC, id))::INT AS place,
    id, title, score, magnitude
FROM analysed WHERE community IS NOT NULL AND score <> 0
QUALIFY place <= 5
