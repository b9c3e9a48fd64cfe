FROM (VALUES ('TERRITORY_PAYER', true, true), ('PAYER_ALL_TERRITORY', false, true),
             ('TERRITORY_ALL_PAYER', true, false), ('NATIONAL', false, false)) levels(level, by_territory, by_payer)
