SELECT day, term, n FROM counts_v WHERE feed = 'board';
