"""Reading dataset folders and binary GIS files (GeoTIFF, shapefile, DBF), and writing result tables."""
