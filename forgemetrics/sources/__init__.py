"""Readers for landed data: Parquet landings, recorded listing pages and live transports."""
