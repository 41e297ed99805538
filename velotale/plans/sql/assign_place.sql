-- In-box points named by a seeded pick among their band's towns.
SELECT activity_id, seq, band, town FROM {{_assigned}} a
