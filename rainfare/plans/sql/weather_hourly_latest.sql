FROM weather
