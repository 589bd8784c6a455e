SELECT * FROM title_ranks WHERE rank <= 20
