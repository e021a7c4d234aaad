SELECT chart, day, rank, title FROM charts_v;
