"""Descriptive analysis of e-commerce sessions: conversion and browsing behaviour."""
