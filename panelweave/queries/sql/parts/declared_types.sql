SELECT unnest(string_split_regex(codes, '\s+')) AS variable_code, declared_type, lowest, highest
FROM (VALUES
    ('tinyint', -128e0, 127e0,
     'altorn fb100 fe030 fi010 fi130 fi150 fi190 fi330 fi340a fi340b fi340c fi340d fi340e fi340f
      fi340g fi340h fi340i fi340j fi340k fi340l fk070 fk075 fk090 fk095 fk100 fk110 fs010 fs020
      hb020 hb050 he020 he040 he080 he090 he100 he110 hh010 hh020 hh060 hh160 hh170 hh190 hh200
      hh240 hk110 hk120 hk130'),
    ('smallint', -32768e0, 32767e0, 'fb010 fk010 fk080 hb010 hh070 hk010'),
    ('float', -3.4028235e38, 3.4028235e38, 'fk250'),
    ('double', -1.7976931348623157e308, 1.7976931348623157e308,
     'fg010 fg030 fg080 fg140 fk060 fk060_2 fk060_3 fk060_4 hg070 hg110 hh040')
) AS listed(declared_type, lowest, highest, codes)
