"""DataFrame operators: grid arithmetic, cover joins, raster neighbourhoods, nearest neighbour, table helpers."""
