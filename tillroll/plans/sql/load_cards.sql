SELECT * FROM cards_final
