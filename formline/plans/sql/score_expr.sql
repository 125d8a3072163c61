-- Score of landed row l under the weights of rulebook row r (a fragment).
l.pts * coalesce(r.weights['PTS'], 0) + l.reb * coalesce(r.weights['REB'], 0)
    + l.ast * coalesce(r.weights['AST'], 0) + l.stl * coalesce(r.weights['STL'], 0)
    + l.blk * coalesce(r.weights['BLK'], 0) + l.tov * coalesce(r.weights['TOV'], 0)
    + CASE WHEN map_contains(r.weights, 'FG3M') THEN l.fg3m * r.weights['FG3M'] ELSE 0 END
